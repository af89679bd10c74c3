"""End-to-end batch plans: loading documents into the store and publishing it."""
