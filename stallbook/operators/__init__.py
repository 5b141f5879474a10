"""DataFrame transformations. These operators don't read or publish tables."""
