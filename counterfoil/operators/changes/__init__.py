"""Change data capture (CDC): publish the database change log to topics, then consume and validate them."""
