"""Structured Streaming jobs: continuous and bounded scoring runs, fan-out to
several sinks, resumable checkpoints and the alert-to-label-queue stream."""
