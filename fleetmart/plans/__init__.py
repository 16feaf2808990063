"""Pipeline stages (extract, validate, transform, load) and their orchestration."""
