"""The model dependency graph and the jobs that run models in dependency order."""
