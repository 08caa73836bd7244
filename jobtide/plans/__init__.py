"""Jobs composed from the operators: curation, harvest, daily runs, reports, quality views, models."""
