"""Writers: the partitioned archive and history, metric tables, the user dimension, JDBC."""
