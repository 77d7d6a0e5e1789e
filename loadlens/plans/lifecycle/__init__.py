"""Load test lifecycle: admission control for starts, and resource teardown."""
