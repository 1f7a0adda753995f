"""Writers for export formats consumed by users and downstream tools."""
