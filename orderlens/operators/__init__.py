"""DataFrame -> DataFrame operators; each works on a static table and on a stream."""
