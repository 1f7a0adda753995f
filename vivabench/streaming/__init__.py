"""Restartable streams that update tables incrementally.

Log rows can be duplicated or arrive days late. By default no stream drops late data, so results do not depend on
arrival order, batch boundaries or restarts.
"""
