"""Sources: stored tables, partner payload files, JDBC and a seeded generator."""
