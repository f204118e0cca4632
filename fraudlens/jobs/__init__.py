"""Restartable jobs that connect sources and operators to warehouse tables."""
