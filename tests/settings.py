"""Spark configuration shared across tests."""

# Disable automatic broadcast joins so query plans match those for tables too large to broadcast.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
