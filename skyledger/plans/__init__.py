"""Pipeline stages: record transformation, batch loading, load auditing and orchestration of scheduled runs."""
