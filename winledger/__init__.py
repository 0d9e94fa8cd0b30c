"""PySpark pipeline for analyzing baseball payroll efficiency.

Reads payroll workbooks and statistics leaderboards, and produces validated tables of cost per win (WAR, wins
above replacement), surplus value and team efficiency.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run on executors are serialized with their tasks. The
# package then only needs to be importable on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
