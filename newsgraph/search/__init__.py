"""Search, export and profile stored records."""
