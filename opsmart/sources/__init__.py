"""Feed schemas, readers and table storage."""
