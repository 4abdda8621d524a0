"""DataFrame operators that take their key, order and value columns as parameters."""
