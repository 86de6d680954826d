"""Batch and streaming product recommendations. Each job runs as a subcommand."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from shelfrank.cli import streams
from shelfrank.session import build_session
from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.table import SchemaError
