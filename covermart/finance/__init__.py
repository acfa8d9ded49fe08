"""New business value (NBV) trends and audit sampling."""
