"""DataFrame transformations. Unless stated otherwise, they expect one row per store, family and date."""
