"""Writers: new locations only, keyed inserts and upserts, and text report lines."""
