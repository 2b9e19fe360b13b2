"""Writers: text exports, catalog tables, JDBC tables."""
