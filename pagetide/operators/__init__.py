"""General-purpose distributed operators, independent of the page view domain."""
