"""Writers: run folders, versioned tables and keyed merges."""
