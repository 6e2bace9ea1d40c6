"""Distributed training and inference for the GraphSAGE classifier on graphs of any size."""
