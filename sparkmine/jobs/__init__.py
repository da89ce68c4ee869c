"""Batch jobs invoked by the CLI. Each reads from input paths and writes to an output path."""
