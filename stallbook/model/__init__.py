"""The marketplace data model: table schemas, file layouts and constraints."""
