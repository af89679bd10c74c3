"""DataFrame-to-DataFrame operators over diary documents and the stored tables."""
