"""Consistency checks between a streaming query's checkpoint and its outputs."""

from collections.abc import Iterable

from ticketloom.sinks.folders import Folder


def validate_checkpoint(checkpoint: Folder, outputs: Iterable[Folder]) -> None:
    """Raise `FileExistsError` if any output contains data but the checkpoint has no offset log.

    Without its checkpoint, a query restarts batch IDs at 0. Sinks would treat the new batches as replays
    of committed ones and silently drop their messages.
    """
    if (checkpoint / "offsets").exists():
        return
    for output in outputs:
        if output.holds_data():
            raise FileExistsError(
                f"{output.path} holds data, but the checkpoint {checkpoint.path} is missing. "
                "Restore the checkpoint, or choose a new output folder."
            )
