"""Topic jobs: payload errors, traffic, consumer lag and exports."""
