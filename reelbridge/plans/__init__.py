"""Pipelines that chain several batch and streaming stages within one workspace."""
