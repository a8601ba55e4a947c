"""Writers: headed CSV, JSON Lines, exact files, streamed delimited files, versioned tables."""
