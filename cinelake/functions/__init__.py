"""Column-level building blocks: parsing of delivered text, bands and labels."""
