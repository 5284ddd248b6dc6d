"""Spark-native training and evaluation of anomaly classifiers on labeled connection data.

Every public function takes and returns DataFrames (or fitted MLlib models); the heavy
work is expressed with the DataFrame API and MLlib so Catalyst and the scheduler can
distribute it.
"""
