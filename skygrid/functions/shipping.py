"""Making skygrid's task-side Python code available on executors.

Functions that run inside tasks (FITS decoding, PNG encoding) are pickled by value, so the
executors need neither this package installed nor a shipped archive.
"""

from __future__ import annotations

_done = False


def ship_by_value() -> None:
    """Pickle every function of the ``skygrid`` package by value from now on."""
    global _done
    if _done:
        return
    import skygrid
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(skygrid)
    _done = True
