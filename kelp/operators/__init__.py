"""DataFrame -> DataFrame operators for keyed logs and changelog tables."""
