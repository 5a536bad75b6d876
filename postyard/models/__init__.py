"""Models built from stored posts: tag networks, post similarity and prediction."""
