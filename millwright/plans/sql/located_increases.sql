-- Counter increases with the label and location of their tag.
SELECT c.*, label, location_id
FROM $counter_increases c JOIN sensor_tags ON tag_name = tag JOIN locations USING (location_id)
