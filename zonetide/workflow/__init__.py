"""Orchestrate the pipeline steps and save their results in one output folder."""

from zonetide.workflow.steps import DEFAULT_STEPS, STEPS, run_steps
from zonetide.workflow.workspace import Workspace

__all__ = ["DEFAULT_STEPS", "STEPS", "Workspace", "run_steps"]
