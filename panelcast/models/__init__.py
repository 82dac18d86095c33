"""MLlib regression pipelines, the model registry and model explanations."""
