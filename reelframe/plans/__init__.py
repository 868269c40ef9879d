"""Jobs over a data folder: each function takes a session and the folder
holding the Parquet tables and returns a DataFrame."""
