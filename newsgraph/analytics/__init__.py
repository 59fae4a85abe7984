"""Reports on the record store: news coverage by entity, topic, location, time and tone."""
