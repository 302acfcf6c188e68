import os
import sys

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from spark_fixtures import scratch, small_dir, spark  
