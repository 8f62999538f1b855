"""The sales models: staging, marts, metrics, history reads and jobs."""
