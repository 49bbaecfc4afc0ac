"""Exceptions for job failures that an operator can act on."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class RegistryError(Exception):
    """The data or storage does not meet a job's preconditions."""


class MissingInputError(RegistryError):
    """A required input file, extract or table does not exist."""


class MissingColumnsError(RegistryError):
    """An input is missing required columns."""


class MalformedFileError(RegistryError):
    """A file cannot be parsed in the expected format without data loss."""


class HeaderCollisionError(MalformedFileError):
    """Multiple headers in a file normalize to the same column name."""


class RunStopped(Exception):
    """A stop was requested. This is not a failure: nothing is retried or reported."""


# Exceptions a job may catch to continue with its remaining datasets, checks or retries.
JOB_FAILURES = (RegistryError, PySparkException, Py4JJavaError)
