"""Line-flow analytics: step durations, queue times, utilization, routes and fault exposure."""
