"""Spark execution utilities: staging intermediate results, running actions concurrently and timing them."""
