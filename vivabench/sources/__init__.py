"""Readers for stored tables and files, and clients that call remote services and log the responses."""
