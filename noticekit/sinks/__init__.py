"""Writers for feed files, archives and audit tables."""
