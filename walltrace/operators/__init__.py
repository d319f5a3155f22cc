"""DataFrame -> DataFrame operators over job tables, predictions and vectors."""
