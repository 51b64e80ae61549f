"""Silver and gold builds, the whole pipeline, and ready-made jobs."""
