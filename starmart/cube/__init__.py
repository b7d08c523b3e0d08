"""Sales and purchasing OLAP cube: model, date dimension, request execution and materialization."""
