"""Spark jobs for incident records and mail archives.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers
and writers, ``models`` machine learning models, ``plans`` batch jobs and ``streaming`` their
streaming counterparts.
"""

__version__ = "0.2.0"
