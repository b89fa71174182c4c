"""trellis: graph analytics on Spark DataFrames.

Every operator takes DataFrames and returns a DataFrame; iterative algorithms
run as driver loops that keep only scalars on the driver and cut lineage with
reliable checkpoints in the session's checkpoint directory.
"""

from trellis.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
