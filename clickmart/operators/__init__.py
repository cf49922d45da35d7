"""DataFrame operators: star schema, entities, marts, checks and models."""
