"""Statistical process control and trace analysis on the sensor history."""
