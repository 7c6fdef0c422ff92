"""Writers: console, files, Kafka, key-value hash, search index and JDBC."""
