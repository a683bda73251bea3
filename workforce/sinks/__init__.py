"""Writers: delimited folders, document collections, clustered tables, staged raw files."""
