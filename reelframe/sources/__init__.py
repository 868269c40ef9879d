"""Table loading, CSV scans and exports, and catalog feed parsing."""
