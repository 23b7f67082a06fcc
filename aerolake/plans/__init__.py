"""Jobs over a base folder of landed tables, each returning a DataFrame."""
