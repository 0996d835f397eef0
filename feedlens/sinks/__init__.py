"""Writers: files, console, message topics, key-value stores, search indexes."""
