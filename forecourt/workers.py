"""Getting the few Python helpers that run inside tasks to the executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors need not install the package.

    Such functions may use their own module, the standard library, NumPy, pandas and PyArrow.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
