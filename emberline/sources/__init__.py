"""Inputs: the record envelope of sharded streams, pickup CSV lines and saved models."""
