"""Plans: named queries over a folder of input tables, daily stages and pipelines."""
