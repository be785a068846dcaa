"""End-to-end batch jobs. Each writes its layers in a failure-safe order and can be rerun."""
