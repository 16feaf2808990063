"""The star schema: four dimensions, two fact tables and their integrity constraints."""
