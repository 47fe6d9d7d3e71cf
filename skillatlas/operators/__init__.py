"""DataFrame-to-DataFrame analyses of skill records."""
