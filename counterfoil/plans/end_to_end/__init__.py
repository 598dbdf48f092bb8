"""End-to-end pipelines, from payment commands to reports."""
